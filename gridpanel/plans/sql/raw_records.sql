select 'generation' as dataset, * rename (generation_twh as reading, share_of_generation_pct as share_pct)
from raw_electricity_generation
union all by name
select 'demand' as dataset, * rename (demand_twh as reading)
from raw_electricity_demand
union all by name
select 'emissions' as dataset, * rename (emissions_mtco2 as reading, share_of_emissions_pct as share_pct)
from raw_power_sector_emissions
union all by name
select 'carbon_intensity' as dataset, * rename (emissions_intensity_gco2_per_kwh as reading)
from raw_carbon_intensity
