-- uses: analysis_panel
select
    country_code, month,
    if(count(columns('^of_(.*)')) over frame = 12, avg(columns('^of_(.*)')) over frame, null)
        as "\1_12m_avg"
from (
    select country_code, month, renewable_share_pct as of_renewable_share,
        carbon_intensity_gco2_per_kwh as of_carbon_intensity,
        net_import_dependence_pct as of_import_dependence
    from analysis_panel
    where in_comparable_period
)
window frame as (partition by country_code order by month rows 11 preceding)
