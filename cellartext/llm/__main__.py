"""Command-line interface: ``python -m cellartext.llm JOB DATA_DIR OUTPUT_DIR [options]``."""

from cellartext.cli import main
from cellartext.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.benchmark_leaks,
        queries.boilerplate_losses,
        queries.collapsed_documents,
        queries.delivery_without_boilerplate,
        queries.documents_without_boilerplate,
        queries.formatted_branches,
        queries.formatted_chats,
        queries.licence_scan,
        queries.near_duplicate_classes,
        queries.quality_verdicts,
        queries.repaired_chats,
        queries.source_mix,
        queries.token_counts,
        queries.token_file_index,
        queries.toxicity_scores,
        queries.url_verdicts,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
