-- uses: staged_records
select country_name, country_code, month, energy_source,
    reading as generation_twh, share_pct as share_of_generation_pct
from staged_records
where dataset = 'generation'
