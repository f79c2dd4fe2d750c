-- uses: country_summary, transition_summary, import_dependence_summary
select
    ranking,
    (row_number() over (partition by ranking order by round(score, 6) desc, country_code))::int
        as position,
    country_code, score
from (
    select country_code, average_renewable_share_pct, carbon_intensity_reduction_pct,
        average_import_dependence_pct
    from country_summary
    left join transition_summary using (country_code)
    left join import_dependence_summary using (country_code)
) unpivot (score for ranking in (columns(* exclude (country_code))))
qualify position <= 10
