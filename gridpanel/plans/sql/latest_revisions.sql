-- uses: staged_revisions, dataset_columns
select dataset, country_name, country_code, month, energy_source, reading, share_pct,
    is_withdrawn, revision_id, count(*) over same_key as versions
from (
    select * replace (
        if(share_column is null, null, energy_source) as energy_source,
        if(share_column is null, null, share_pct) as share_pct
    )
    from staged_revisions join dataset_columns using (dataset)
    where not is_aggregate_entity and country_code is not null and month is not null
        and (share_column is null or not is_aggregate_series and series is not null)
)
window same_key as (partition by dataset, country_code, month, energy_source)
qualify row_number() over (same_key order by published_at desc, revision_id desc) = 1
