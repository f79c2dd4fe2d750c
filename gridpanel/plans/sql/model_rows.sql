-- uses: stg_electricity_generation, stg_power_sector_emissions, dim_country, dim_month, fct_carbon_intensity_forecast
select 'stg_electricity_generation' as model, to_json(t) as cells from stg_electricity_generation t
union all select 'stg_electricity_demand', to_json(t) from stg_electricity_demand t
union all select 'stg_power_sector_emissions', to_json(t) from stg_power_sector_emissions t
union all select 'stg_carbon_intensity', to_json(t) from stg_carbon_intensity t
union all select 'int_generation_monthly', to_json(t) from int_generation_monthly t
union all select 'int_emissions_monthly', to_json(t) from int_emissions_monthly t
union all select 'fct_country_monthly_energy', to_json(t) from fct_country_monthly_energy t
union all select 'dim_country', to_json(t) from dim_country t
union all select 'dim_month', to_json(t) from dim_month t
union all select 'fct_carbon_intensity_forecast', to_json(t) from fct_carbon_intensity_forecast t
