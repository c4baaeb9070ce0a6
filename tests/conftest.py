from spark_fixtures import data_root, medium_root, odd_root, small_root, spark

__all__ = ["data_root", "medium_root", "odd_root", "small_root", "spark"]
