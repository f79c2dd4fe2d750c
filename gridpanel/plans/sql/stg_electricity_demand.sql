-- uses: staged_records
select country_name, country_code, month, reading as demand_twh
from staged_records
where dataset = 'demand'
