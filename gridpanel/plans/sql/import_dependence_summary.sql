-- uses: analysis_panel
select
    country_code,
    count(*) as observations,
    avg(net_imports_twh) as average_net_imports_twh,
    avg(net_import_dependence_pct) as average_import_dependence_pct,
    count(*) filter (net_imports_twh > 0) as net_importer_months,
    count(*) filter (net_imports_twh < 0) as net_exporter_months,
    100 * net_exporter_months / observations as exporter_month_share_pct
from analysis_panel
where in_comparable_period
group by country_code
