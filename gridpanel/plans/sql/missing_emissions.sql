-- uses: analysis_panel
select country_name, country_code, month, columns('.*_emissions_mtco2')
from analysis_panel
where total_emissions_mtco2 is null
