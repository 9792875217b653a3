"""Cutoff timestamp for the models' train/test split."""

TRAIN_BEFORE = "2024-09-04T00:00:00Z"
