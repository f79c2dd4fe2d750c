-- uses: staged_records
select
    dataset, country_code,
    last_day(month) + 1 as gap_start,
    (date_trunc('month', later) - interval 1 month)::date as gap_end,
    (date_diff('month', month, later) - 1)::int as missing_months
from (
    select *, lead(month) over (partition by dataset, country_code order by month) as later
    from staged_records
    where country_code is not null and month is not null
)
where missing_months > 0
