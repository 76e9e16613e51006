from tests.fixtures import data_dir, empty_dir, odd_dir, sample_dir, spark, strained

__all__ = ["data_dir", "empty_dir", "odd_dir", "sample_dir", "spark", "strained"]
