-- uses: stg_electricity_demand, int_generation_monthly, int_emissions_monthly, stg_carbon_intensity
select
    *,
    if(domestic_generation_twh <> 0,
        100 * columns('^(renewable|fossil|nuclear)_generation_twh$') / domestic_generation_twh,
        null) as "\1_share_pct",
    if(demand_twh <> 0, 100 * net_imports_twh / demand_twh, null) as net_import_dependence_pct,
    electricity_supply_twh - demand_twh as supply_demand_gap_twh
from stg_electricity_demand
left join (select * exclude (country_name) from int_generation_monthly) using (country_code, month)
left join (select * exclude (country_name) from int_emissions_monthly) using (country_code, month)
left join (select * exclude (country_name) from stg_carbon_intensity) using (country_code, month)
