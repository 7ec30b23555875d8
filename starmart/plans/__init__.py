"""The music star-schema jobs; each public job takes ``(spark, source_dir)``."""
