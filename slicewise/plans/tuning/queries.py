"""Classification and hyperparameter search reports on the labelled measurements in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from slicewise.plans.tuning.svm_grid import run_grid_search
from slicewise.sources.schemas import MEASUREMENT_COLUMNS
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table
