"""panelforge: Spark-native operators and jobs for firm-year panel studies.

Load versioned snapshots of annual accounts, clean and profile the panel, build and winsorize
ratios, describe them, and fit pooled, two-way fixed-effects and random-effects regressions
with robust or clustered errors, with all row-level work running on Spark.
"""

from .config import DEFAULT, StudyConfig

__all__ = ["DEFAULT", "StudyConfig"]
