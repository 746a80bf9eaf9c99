"""Text standardisation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.values import ColumnOrName, as_column


def title_case(text: ColumnOrName, usual: Iterable[str] = ()) -> Column:
    """Capitalise every run of letters: ``d'água-sul`` becomes ``D'Água-Sul``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each run.
    Common values listed in ``usual`` take a fast path that needs only an equality check.
    """
    text = as_column(text)
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    title_cased = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    return F.coalesce(
        *[F.when(text == value, value.title()) for value in usual], title_cased
    )


def fold(text: ColumnOrName) -> Column:
    """Normalise text for comparison: lowercase it, strip accents, and trim and collapse spaces."""
    # Spark has no built-in Unicode normalisation, so that step uses a pandas UDF.
    nfd_udf = F.pandas_udf(lambda series: series.str.normalize("NFD"), "string")
    unaccented = F.regexp_replace(nfd_udf(F.lower(text)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, " +", " "))
