-- uses: fct_country_monthly_energy
select
    unnest(map_keys(filled)) as column_name,
    unnest(range(1, 21))::int as position,
    unnest(['string', 'string', 'date'] || repeat(['double'], 17)) as data_type,
    unnest(map_values(filled)) as non_null_count,
    * exclude (filled)
from (
    select
        (
            select to_json(counts)::map(varchar, bigint)
            from (select count(columns(*)) from fct_country_monthly_energy) counts
        ) as filled,
        count(*) as row_count, count(distinct country_code) as countries,
        min(month) as first_month, max(month) as last_month
    from fct_country_monthly_energy
)
