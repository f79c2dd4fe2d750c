"""Run a corpus query by name: ``python -m gridpanel.llm <query> --data <table directory>``."""

import sys

from gridpanel.__main__ import main
from gridpanel.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.sampled_segmentations,
        queries.token_counts,
        queries.embedding_duplicates,
        queries.packed_sequences,
        queries.document_languages,
        queries.license_notices,
        queries.toxicity_scores,
        queries.document_shards,
        queries.similar_documents,
        queries.nearest_embeddings,
    )
}

if __name__ == "__main__":
    sys.exit(main(plans=QUERIES))
