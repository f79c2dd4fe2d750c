-- uses: stg_electricity_demand
select country_code, country_name
from stg_electricity_demand
group by all
having count(country_code || country_name) > 0
