"""A PySpark warehouse that turns raw CSV exports of video game catalogues into market analytics."""
