"""lendscope: profile, clean, chart and classify loan-application tables on Spark.

Every public function takes Spark DataFrames (or a SparkSession plus paths) and
returns a lazy DataFrame, so the work stays distributed; nothing collects input
rows to the driver.
"""

__version__ = "0.1.0"
