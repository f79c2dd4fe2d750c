-- uses: staged_records
select country_name, country_code, month, energy_source,
    reading as emissions_mtco2, share_pct as share_of_emissions_pct
from staged_records
where dataset = 'emissions'
