"""Reusable DataFrame operators, independent of input directories and table names.

- Building blocks: storing, joins, patterns, numbering, scans, ranking, merging, components,
  batches, ragged.
- Cleaning: type_lists, classify, corrections, charsets, source_repair, tidy, outliers.
- Words: words, buckets, exploration, sketches, sampling.
- Vectors: matrix, weighting, points, centres, copies.
- Similarity: distances, cosine_join, neighbours, descent.
- Topics: topics, count_blocks, topic_start, topic_steps, topic_reports, topic_naming.
- Clusters and maps: kmeans, ward, agglomeration, leaf_hierarchy, density, stability, maps, eigen,
  landmarks, agreement.
"""
