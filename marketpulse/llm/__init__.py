"""Preparation of text corpora for language-model training: sharding, language
identification, quality rules, deduplication, benchmark decontamination, secret
scans, tokenization and language-model scores, each as a Spark job."""
