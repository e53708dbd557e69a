"""CLI entry point for the corpus queries: ``python -m tallyworks.llm <query> <data_dir>``."""

from tallyworks.cli import main
from tallyworks.llm import queries

COMMANDS = (
    queries.license_matches,
    queries.personal_data_report,
    queries.secret_report,
    queries.duplicate_classes,
    queries.language_model_scores,
    queries.packed_token_export,
    queries.quality_report,
    queries.contamination_report,
    queries.sentence_piece_round_trip,
    queries.unigram_token_counts,
    queries.benchmark_search,
    queries.embedding_classes,
    queries.top_collocations,
)

if __name__ == "__main__":
    main(jobs={command.__name__: command for command in COMMANDS})
