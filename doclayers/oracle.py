"""Reference SQL, runnable in DuckDB over the input tables registered as views
under their names, for the queries whose result SQL states directly."""

from doclayers.operators.enrich import DUPLICATE_LOOKUP_CODES_SQL
from doclayers.plans.outputs import REGISTERED_TENANTS_SQL
from doclayers.sources.couch import (
    CURRENT_DOCUMENTS_SQL,
    EXPORT_QUALITY_COUNTS_SQL,
    FOLDED_DOCUMENTS_SQL,
    READ_DOCUMENTS_SQL,
    TYPED_DOCUMENTS_SQL,
)

ORACLE_SQL = {
    "current_documents": CURRENT_DOCUMENTS_SQL,
    "export_quality_counts": EXPORT_QUALITY_COUNTS_SQL,
    "duplicate_lookup_codes": DUPLICATE_LOOKUP_CODES_SQL,
    "registered_tenants": REGISTERED_TENANTS_SQL,
    "read_documents": READ_DOCUMENTS_SQL,
    "typed_documents": TYPED_DOCUMENTS_SQL,
    "folded_documents": FOLDED_DOCUMENTS_SQL,
}
