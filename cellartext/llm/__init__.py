"""Text preparation for language-model training. The rest of the library doesn't depend on this.

- Filtering: quality, toxicity, licences, url_filter, decontamination, near_duplicates.
- Cleaning: conversation_repair, periodic_runs, line_dedup.
- Dataset assembly: mixing, reply_trees, chat_template.
- Tokenization: tokenizing, token_counts, token_files.
- Jobs over a directory of tables: queries and reports, with the tables declared in tables.

Row-wise operators return their input with result columns added. An input column with the same name
as a result column is replaced, and all others pass through. The remaining operators read only the
columns that they name.
"""
