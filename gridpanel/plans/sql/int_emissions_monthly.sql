-- uses: source_group_totals
select
    country_name, country_code, month,
    renewable as renewable_emissions_mtco2, fossil as fossil_emissions_mtco2,
    nuclear as nuclear_emissions_mtco2, total as total_emissions_mtco2
from source_group_totals
where dataset = 'emissions'
