-- uses: fct_country_monthly_energy
select
    *,
    month(month)::int as calendar_month,
    date_diff('month', date '2016-01-01', month)::int as time_index,
    year(month) >= 2016 as in_comparable_period,
    year(month) between 2016 and 2025 as in_complete_years,
    month between date '2016-01-01' and date '2026-06-01' and total_emissions_mtco2 is not null
        as in_emissions_period
from fct_country_monthly_energy
where country_code is not null and month is not null
qualify count(*) over (partition by country_code, month) = 1
