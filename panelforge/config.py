"""Study configuration: every column name, threshold and label of the leverage study.

The operators in this package are generic ``DataFrame -> DataFrame`` functions over any
(entity, period) panel. ``StudyConfig`` gathers the choices that turn them into the study of
leverage and profitability of small and medium firms; change a field to adapt the study.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Record flags of a standard annual, industrial, domestic-source, consolidated record.
STANDARD_FLAGS = {"datafmt": "HIST_STD", "indfmt": "INDL", "popsrc": "I", "consol": "C"}

# Identifier and code columns that stay text: never coerced to numbers (leading zeros survive).
PROTECTED_TEXT_COLUMNS = (
    "gvkey", "conm", "cusip", "isin", "sedol", "tic",
    "naics", "sic", "loc", "curcd", "fic", "exchg",
    "costat", "stalt", "datafmt", "indfmt", "popsrc", "consol",
)

# Accounts variables whose completeness the cleaning profile reports, in display order.
COMPLETENESS_COLUMNS = (
    "at", "sale", "ib", "ni", "xrd", "dltt", "seq", "emp", "capx", "ebit", "ebitda", "ppent",
)

# Columns of the clean-panel preview, in display order.
PREVIEW_COLUMNS = ("gvkey", "conm", "fyear", "loc", "curcd", "at", "sale", "ib", "xrd", "dltt", "emp")

# Accounts items whose later restatements are reported, in display order.
RESTATED_ITEMS = ("at", "sale", "seq", "emp", "ib", "dltt", "capx", "che")


@dataclass(frozen=True)
class StudyConfig:
    entity: str = "gvkey"
    period: str = "fyear"
    snapshot_col: str = "pull_id"
    start_period: int = 2015
    end_period: int = 2024
    flags: dict = field(default_factory=lambda: dict(STANDARD_FLAGS))
    currency_col: str = "curcd"
    currency: str = "EUR"
    country_col: str = "loc"
    protected: tuple = PROTECTED_TEXT_COLUMNS
    # Sample filters: at > 0.1, sale > 0, seq > 0; at >= 1; emp < 0.25 or at <= 43.
    quality_above: dict = field(default_factory=lambda: {"at": 0.1, "sale": 0.0, "seq": 0.0})
    min_size_col: str = "at"
    min_size: float = 1.0
    sme_staff_col: str = "emp"
    sme_max_staff: float = 0.25
    sme_assets_col: str = "at"
    sme_max_assets: float = 43.0
    sme_combine: str = "or"
    # Ratios over total assets; a missing numerator counts as zero for the zero-filled ones.
    assets: str = "at"
    income: str = "ib"
    zero_filled: dict = field(default_factory=lambda: {
        "leverage": "dltt", "capx_intensity": "capx", "cash_ratio": "che"})
    core_vars: tuple = ("roa", "leverage", "ln_at")
    winsor_vars: tuple = ("roa", "leverage", "capx_intensity", "cash_ratio")
    winsor_lower: float = 0.01
    winsor_upper: float = 0.99
    min_obs: int = 3
    # Regression setup.
    outcome: str = "roa"
    main: str = "leverage"
    interaction: str = "lev_x_size"
    moderator: str = "ln_at"
    controls: tuple = ("ln_at", "capx_intensity", "cash_ratio")
    describe_vars: tuple = ("roa", "leverage", "ln_at", "capx_intensity", "cash_ratio")
    leverage_bins: int = 15
    size_bins: int = 10
    histogram_bins: int = 60
    fe_re_threshold: float = 0.005
    ols_fe_threshold: float = 20.0

    @property
    def study_columns(self) -> list[str]:
        """Panel columns that the sample's filters, ratios and reports use."""
        return list(dict.fromkeys([
            self.entity, self.period, self.country_col, *self.quality_above, self.min_size_col,
            self.sme_staff_col, self.sme_assets_col, self.assets, self.income,
            *self.zero_filled.values()]))

    @property
    def base_regressors(self) -> list[str]:
        return [self.main, *self.controls]

    @property
    def regression_vars(self) -> list[str]:
        return [self.outcome, self.main, self.interaction, *self.controls]


DEFAULT = StudyConfig()
