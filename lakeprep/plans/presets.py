"""The employment-link delivery (reference year 2020) as an ingest spec."""

from __future__ import annotations

from lakeprep.plans.ingest import IngestSpec

# Reference year of the delivery; staged as the constant partition key ``ano``.
REFERENCE_YEAR = 2020

# Layout positions whose headers carry accents or slashes and are therefore
# renamed by position rather than by header text in the mapped staging.
POSITIONAL_COLUMNS = (7, 11, 12, 15, 17, 22, 23, 25, 27, 30, 31, 34, 35, 40, 44, 48)

EMPLOYMENT_2020 = IngestSpec(
    constants={"ano": REFERENCE_YEAR},
    state_source="municipio",
    state_column="uf",
    lenient_int_columns=("mes_desligamento",),
    decimal_comma_prefixes=("vl_",),
    partition_by=("ano", "uf"),
)

EMPLOYMENT_2020_MAPPED = IngestSpec(
    constants={"ano": REFERENCE_YEAR},
    state_source="municipio",
    state_column="uf",
    lenient_int_columns=("mes_desligamento",),
    decimal_comma_prefixes=("vl_",),
    partition_by=("ano", "uf"),
    max_writers=50,
    with_lineage=False,
    infer_from="all",
    positional_columns=POSITIONAL_COLUMNS,
)
