-- uses: staged_records, latest_revisions
select stored.*
from staged_records stored
anti join latest_revisions revised
    on stored.dataset = revised.dataset and stored.country_code = revised.country_code
    and stored.month = revised.month and stored.energy_source is not distinct from revised.energy_source
union all by name
select * exclude (is_withdrawn, versions) from latest_revisions where not is_withdrawn
