-- uses: upsert_revisions
select country_code, month as last_month, last_day(month) + 1 as forecast_month,
    reading as predicted, revision_id
from upsert_revisions
where dataset = 'carbon_intensity'
    and country_code is not null and month is not null and reading is not null
qualify row_number() over (partition by country_code order by month desc, reading desc) = 1
