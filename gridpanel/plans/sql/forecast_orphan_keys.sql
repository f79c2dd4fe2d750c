-- uses: fct_carbon_intensity_forecast, dim_country, dim_month
select 'country_code' as column_name, country_code, month
from fct_carbon_intensity_forecast anti join dim_country using (country_code)
union all
select 'month', country_code, month
from fct_carbon_intensity_forecast anti join dim_month on month = month_start
