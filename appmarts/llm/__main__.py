"""CLI entry point for the corpus jobs: ``python -m appmarts.llm JOB INPUT_DIR``."""

from appmarts.cli import main
from appmarts.llm.bpe import token_digests
from appmarts.llm.decontamination import benchmark_contamination
from appmarts.llm.embedding_dedup import embedding_duplicates
from appmarts.llm.language_id import document_languages
from appmarts.llm.license_scan import document_licenses
from appmarts.llm.minhash_dedup import document_duplicates
from appmarts.llm.pseudonyms import pseudonymized_documents
from appmarts.llm.secret_scan import document_secrets
from appmarts.llm.substring_dedup import repeated_passages
from appmarts.llm.url_filter import page_verdicts

JOBS = (
    benchmark_contamination,
    document_duplicates,
    document_languages,
    document_licenses,
    document_secrets,
    embedding_duplicates,
    page_verdicts,
    pseudonymized_documents,
    repeated_passages,
    token_digests,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
