-- uses: staged_response_records
select
    dataset, file_name, country_code, month, energy_source,
    case
        when ages = [1] then 'added'
        when ages = [2] then 'removed'
        when coalesce(abs(new_reading - old_reading) > 1e-9, new_reading is distinct from old_reading)
            then 'revised'
    end as change_type,
    old_reading, new_reading
from (
    select dataset, file_name, country_code, month, energy_source, list(distinct age) as ages,
        sum(reading) filter (age = 2) as old_reading, sum(reading) filter (age = 1) as new_reading
    from staged_response_records
    where age <= 2
    group by all
)
semi join (from run_responses where age = 2) using (dataset, file_name)
where change_type is not null
