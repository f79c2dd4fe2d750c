-- uses: analysis_panel
select country_code, month, total_emissions_mtco2,
    if(count(*) over frame = 12, avg(total_emissions_mtco2) over frame, null)
        as total_emissions_12m_avg
from analysis_panel
where in_emissions_period
window frame as (partition by country_code order by month rows 11 preceding)
