-- uses: model_table
select country_code, month, carbon_intensity_gco2_per_kwh as actual, carbon_intensity_lag_1 as predicted
from model_table
where split = 'Final test'
