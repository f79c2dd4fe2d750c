-- uses: fct_country_monthly_energy
select country_code, month, demand_twh, carbon_intensity_gco2_per_kwh,
    renewable_share_pct, fossil_share_pct, nuclear_share_pct, total_emissions_mtco2
from fct_country_monthly_energy
where least(demand_twh, carbon_intensity_gco2_per_kwh) <= 0
    or least(renewable_share_pct, fossil_share_pct, nuclear_share_pct, total_emissions_mtco2) < -1e-9
    or greatest(renewable_share_pct, fossil_share_pct, nuclear_share_pct) > 100 + 1e-9
    or abs(renewable_share_pct + fossil_share_pct + nuclear_share_pct - 100) > 0.001
