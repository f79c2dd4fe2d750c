-- uses: staged_records
select country_name, country_code, month, reading as carbon_intensity_gco2_per_kwh
from staged_records
where dataset = 'carbon_intensity'
