-- uses: fct_country_monthly_energy
select distinct
    (year(month) * 100 + month(month))::int as month_key,
    month as month_start,
    year(month)::int as calendar_year,
    month(month)::int as calendar_month_number,
    concat('Q', quarter(month)) as calendar_quarter,
    monthname(month) as month_name,
    left(month::varchar, 7) as year_month
from fct_country_monthly_energy
where month is not null
