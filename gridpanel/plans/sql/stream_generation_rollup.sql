-- uses: source_group_totals
select
    country_name, country_code, month,
    renewable as renewable_generation_twh, fossil as fossil_generation_twh,
    nuclear as nuclear_generation_twh, trade as net_imports_twh,
    domestic as domestic_generation_twh, total as electricity_supply_twh, record_count
from source_group_totals
where dataset = 'generation'
