-- uses: analysis_panel
select country_code, calendar_month, count(*) as observations, avg(demand_twh) as average_demand_twh,
    avg(carbon_intensity_gco2_per_kwh) as average_carbon_intensity
from analysis_panel
where in_complete_years
group by all
