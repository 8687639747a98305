"""rareclass: Spark jobs for predicting a rare outcome from health records.

The package cleans and encodes person records, profiles and correlates their
columns, rebalances the rare class with reproducible SMOTE oversampling,
trains and compares tree, forest and logistic models, scores requests in
batch or as a stream, ingests delivered CSV files and runs matrix jobs over
coordinate tables.  Every job is a DataFrame plan; nothing passes whole
through the Spark driver.
"""

__version__ = "0.1.0"
