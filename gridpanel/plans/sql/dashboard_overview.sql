-- uses: analysis_panel
select
    country_code, year(month)::int as calendar_year, count(*) as country_months,
    sum(columns('^(demand_twh|domestic_generation_twh|total_emissions_mtco2)$')) as "\1",
    avg(carbon_intensity_gco2_per_kwh) as average_carbon_intensity,
    100 * sum(columns('^(renewable|fossil|nuclear)_generation_twh$'))
        / nullif(sum(domestic_generation_twh), 0) as "\1_share_pct"
from analysis_panel
group by cube (country_code, calendar_year)
having count(*) > 0
