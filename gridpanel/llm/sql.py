"""Brute-force DuckDB SQL reference implementations of three corpus queries."""

_USABLE_VECTORS_CTE = """
usable as (
    select vec_id, embedding::double[] as v
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      and len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""

_CONNECTED_COMPONENTS_SQL = """
reach (a, b) as (
    select a, b from links
    union
    select reach.a, links.b from reach join links on reach.b = links.a
),
components as (select a, least(a, min(b)) as component_id from reach group by a),
degrees as (select a, count(*) as n_links from links group by a)"""

EMBEDDING_DUPLICATES = f"""
with recursive {_USABLE_VECTORS_CTE},
links as (
    select x.vec_id as a, y.vec_id as b
    from usable x join usable y on len(x.v) = len(y.v) and x.vec_id <> y.vec_id
    where case when len(x.v) = len(y.v) then list_cosine_similarity(x.v, y.v) end >= 0.9
), {_CONNECTED_COMPONENTS_SQL}
select
    vec_id,
    coalesce(n_links, 0) as n_links,
    coalesce(component_id, vec_id) as component_id,
    vec_id = coalesce(component_id, vec_id) as kept
from embeddings
left join components on components.a = vec_id
left join degrees on degrees.a = vec_id
"""

SIMILAR_DOCUMENTS = rf"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as w
    from documents
),
shingles as (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' ')
    )) as shingle
    from words
    where len(w) > 0
),
sizes as (select doc_id, count(*) as n from shingles group by doc_id),
shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as n
    from shingles x join shingles y on x.shingle = y.shingle and x.doc_id <> y.doc_id
    group by all
),
links as (
    select a, b
    from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), {_CONNECTED_COMPONENTS_SQL}
select
    doc_id,
    coalesce(n, 0) as n_shingles,
    coalesce(component_id, doc_id) as component_id,
    coalesce(n_links, 0) as n_links
from documents
left join sizes using (doc_id)
left join components on components.a = doc_id
left join degrees on degrees.a = doc_id
"""

EXACT_NEAREST_EMBEDDINGS = f"""
with {_USABLE_VECTORS_CTE},
distances as (
    select q.vec_id as query_id, c.vec_id, list_distance(q.v, c.v) as score
    from usable q join usable c on len(q.v) = len(c.v) and q.vec_id <> c.vec_id
    where q.vec_id % 100 = 0
)
select
    query_id,
    (row_number() over (partition by query_id order by score, vec_id))::int as rank,
    vec_id,
    score
from distances
qualify rank <= 10
"""
