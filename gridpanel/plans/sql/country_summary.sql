-- uses: analysis_panel
select
    country_code,
    count(*) as observations,
    avg(columns('^(demand_twh|.*_share_pct)$')) as "average_\1",
    avg(carbon_intensity_gco2_per_kwh) as average_carbon_intensity,
    avg(net_import_dependence_pct) as average_net_import_dependence_pct
from analysis_panel
where in_comparable_period
group by country_code
