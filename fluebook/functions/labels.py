"""Column expressions for classifying and labelling installations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from fluebook.functions.columns import ColumnOrName, as_column
from fluebook.scheme import OTHER_SECTOR, COUNTRY_TO_REGISTRY_CODE, SECTOR_CODES, YEAR

# Display labels for the map, listed only where they differ from the short labels.
_SECTOR_DISPLAY_LABELS = {"Power & heat": "Power & heat (combustion)"}
_STATUS_DISPLAY_LABELS = {
    "closed": "Closed (permit revoked)",
    "reporting": f"Reporting in {YEAR}",
    "never": "Never reported",
    "stopped": "Stopped reporting (not revoked)",
}


def first_match(
    cases: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true, or ``default``."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def replace_labels(label: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace the labels listed in ``replacements`` and leave all others unchanged."""
    label = as_column(label)
    return first_match({new: label == old for old, new in replacements.items()}, label)


def sector(activity_code: ColumnOrName) -> Column:
    """Map an activity code to its sector. Codes are compared as strings, so ``020`` does not match ``20``."""
    code = as_column(activity_code)
    cases = {
        name: code.isin([str(number) for number in codes])
        for name, codes in SECTOR_CODES.items()
    }
    return first_match(cases, OTHER_SECTOR)


def status(
    closed: ColumnOrName, tonnes: ColumnOrName, has_emitted: ColumnOrName
) -> Column:
    """Derive the lifecycle status. A site is closed exactly when its permit is revoked, even if it still emits."""
    cases = {
        "closed": as_column(closed),
        "reporting": as_column(tonnes) > 0,
        "stopped": as_column(has_emitted),
    }
    return first_match(cases, "never")


def sector_display_label(short_label: ColumnOrName) -> Column:
    """Return the sector label displayed on the map."""
    return replace_labels(short_label, _SECTOR_DISPLAY_LABELS)


def status_display_label(short_label: ColumnOrName) -> Column:
    """Return the status label displayed on the map."""
    return replace_labels(short_label, _STATUS_DISPLAY_LABELS)


def build_installation_id(registry: ColumnOrName, identifier: ColumnOrName) -> Column:
    """Build the expected installation id. Some actual ids differ, so it is never used as a join key."""
    return concat(registry, lit("_"), as_column(identifier).cast("string"))


def extract_year(date_text: ColumnOrName) -> Column:
    """Extract the year from a date string, or return null if it does not start with four digits."""
    text = as_column(date_text)
    return when(text.rlike(r"\A[0-9]{4}"), substring(text, 1, 4).try_cast("int"))


def rank_tier(
    rank: ColumnOrName, tonnes: ColumnOrName, cutoffs: Sequence[int]
) -> Column:
    """Map an emitter rank to its display tier. Tiers are disjoint: ``Top 100`` starts at rank 21."""
    rank = as_column(rank)
    cases = {f"Top {cutoff}": rank <= cutoff for cutoff in sorted(cutoffs)}
    return first_match(
        {**cases, f"Other emitter {YEAR}": as_column(tonnes) > 0},
        f"No {YEAR} emissions",
    )


def to_registry_country_code(statistical_code: ColumnOrName) -> Column:
    """Convert a statistical office country code to the code used by the registry."""
    return replace_labels(statistical_code, COUNTRY_TO_REGISTRY_CODE)
