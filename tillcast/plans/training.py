"""Labelled training frames: label, drop unlabelled rows, then split by date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.series import complete_forward_label, placeholder_label
from tillcast.operators.split import drop_unlabelled, split_cutoff, time_split
from tillcast.session import cut_lineage


@dataclass
class TrainingFrame:
    """Labelled feature rows with a ``split`` column, and the cutoff used."""

    frame: DataFrame
    cutoff: dt.date | None
    horizon: int
    holdout_days: int
    gap_days: int

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def holdout(self) -> DataFrame:
        return self.frame.where(F.col("split") == "holdout")


def build_training_frame(features: DataFrame, horizon: int = S.HORIZON_DAYS,
                         holdout_days: int = S.HOLDOUT_DAYS, gap_days: int = 0,
                         label: str = S.LABEL_COL, labeller: str = "forward") -> TrainingFrame:
    """Label ``features``, drop rows without a label, and split at one cutoff.

    ``labeller`` is ``"forward"`` (sum of the next ``horizon`` rows, complete
    windows only) or ``"placeholder"`` (rows t - horizon + 2 .. t + 1). The
    cutoff is the largest labelled ``ds`` of the whole table minus
    ``holdout_days``. The labelled rows are checkpointed once, since the
    cutoff and both splits read them.
    """
    if labeller == "forward":
        labelled = complete_forward_label(features, horizon, label)
    elif labeller == "placeholder":
        labelled = placeholder_label(features, horizon, label)
    else:
        raise ValueError(f"labeller must be 'forward' or 'placeholder', not {labeller!r}")
    clean = cut_lineage(drop_unlabelled(labelled, label))
    cutoff = split_cutoff(clean, holdout_days)
    return TrainingFrame(time_split(clean, cutoff, gap_days), cutoff, horizon, holdout_days, gap_days)
