"""Text normalisation rules that map spelling variants to a canonical label."""

from collections.abc import Iterable, Mapping

# Placeholder labels for missing values.
NOT_SPECIFIED = "NOT SPECIFIED"
NOT_APPLICABLE = "NOT APPLICABLE"
NOT_CAPTURED = "DATA NOT CAPTURED"


def fold(text: str) -> str:
    """Trim spaces (U+0020 only), then upper-case. Nulls are preserved."""
    return f"upper(trim({text}))"


def is_missing(text: str) -> str:
    """Check whether a string is null, empty or only spaces. The result is never null."""
    return f"(coalesce(trim({text}), '') = '')"


def any_null(exprs: Iterable[str]) -> str:
    """Check whether any of the expressions is null."""
    return " OR ".join(f"{expr} IS NULL" for expr in exprs) or "false"


def fold_filled(text: str) -> str:
    """Trim and upper-case a string, converting blanks to null."""
    return f"nullif({fold(text)}, '')"


def optional_label(text: str) -> str:
    """Normalise an optional attribute (e.g. project, subtype), defaulting to ``NOT_SPECIFIED``."""
    return f"if({is_missing(text)}, '{NOT_SPECIFIED}', {fold(text)})"


def rooms_label(text: str) -> str:
    """Normalise the room layout. Blank means not applicable (land); ``NA`` means not captured."""
    return _normalize_missing(text, gap_markers="'NA'")


def parking_label(text: str) -> str:
    """Normalise the parking value. Unlike room layouts, it also uses ``N/A`` for not captured."""
    return _normalize_missing(text, gap_markers="'NA', 'N/A'")


def _normalize_missing(text: str, gap_markers: str) -> str:
    return (
        f"CASE WHEN {is_missing(text)} THEN '{NOT_APPLICABLE}'"
        f" WHEN {fold(text)} IN ({gap_markers}) THEN '{NOT_CAPTURED}'"
        f" ELSE {fold(text)} END"
    )


def proper_case(text: str) -> str:
    """Capitalise every run of letters. ``initcap`` splits at spaces only and gives ``Off-plan``."""
    runs = rf"regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}+', 0)"
    capitalized = (
        r"if(run RLIKE r'^\p{L}', upper(left(run, 1)) || lower(substr(run, 2)), run)"
    )
    return f"array_join(transform({runs}, run -> {capitalized}), '')"


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Return a comma-separated list of the names whose condition is true, in input order."""
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"
