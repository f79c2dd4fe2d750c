-- uses: analysis_panel
select country_name, country_code, count(*) as observations,
    min(month) as first_month, max(month) as last_month
from analysis_panel
group by all
