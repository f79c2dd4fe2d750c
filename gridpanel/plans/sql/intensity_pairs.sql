-- uses: fct_country_monthly_energy
select country_code, month, actual,
    lag(actual) over (partition by country_code order by month, actual) as predicted
from (select *, carbon_intensity_gco2_per_kwh as actual from fct_country_monthly_energy)
where actual is not null
