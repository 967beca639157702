"""Object specifications: what a synced object type looks like.

A sync run is the same for every keyed object; only the column list, the name of
the source property that carries the modification time and the declared column
widths differ.  ``ObjectSpec`` holds those, and ``CONTACTS`` and ``COMPANIES`` are
the two ready-made presets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Audit columns every entity table carries after the object's own text columns.
AUDIT_COLUMNS = ("created_at", "modified_at", "synced_at", "is_deleted", "deleted_at")
SOFT_DELETE_COLUMNS = ("is_deleted", "deleted_at")

DEFAULT_WIDTH = 255


@dataclass(frozen=True)
class ObjectSpec:
    """Describes one object type copied from the source into an entity table."""

    object_type: str
    source_key: str
    text_columns: tuple[str, ...]
    modified_property: str
    created_property: str = "createdate"
    required_properties: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: str = "id"
    key_width: int = 50

    @property
    def value_columns(self) -> tuple[str, ...]:
        """Columns an upsert overwrites: the text columns and the two source times."""
        return self.text_columns + ("created_at", "modified_at")

    @property
    def columns(self) -> tuple[str, ...]:
        """Entity table columns in physical order."""
        return (self.key,) + self.text_columns + AUDIT_COLUMNS

    @property
    def optional_properties(self) -> tuple[str, ...]:
        return tuple(c for c in self.text_columns if c not in self.required_properties)

    def width(self, column: str) -> int:
        if column == self.key:
            return self.key_width
        return self.widths.get(column, DEFAULT_WIDTH)

    @property
    def property_schema(self) -> T.StructType:
        """Struct of the source properties, all text, as landed."""
        names = self.text_columns + (self.created_property, self.modified_property)
        return T.StructType([T.StructField(n, T.StringType()) for n in names])

    @property
    def entity_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType(), False)]
        fields += [T.StructField(c, T.StringType()) for c in self.text_columns]
        fields += [
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("synced_at", T.TimestampNTZType()),
            T.StructField("is_deleted", T.BooleanType()),
            T.StructField("deleted_at", T.TimestampNTZType()),
        ]
        return T.StructType(fields)


CONTACTS = ObjectSpec(
    object_type="contacts",
    source_key="contact_id",
    text_columns=("email", "firstname", "lastname", "phone", "jobtitle", "company"),
    modified_property="lastmodifieddate",
    required_properties=("email", "firstname", "lastname"),
    widths={"phone": 50},
)

COMPANIES = ObjectSpec(
    object_type="companies",
    source_key="company_id",
    text_columns=("name", "domain", "industry", "city", "country"),
    modified_property="hs_lastmodifieddate",
    required_properties=("name",),
)

SPECS = {CONTACTS.object_type: CONTACTS, COMPANIES.object_type: COMPANIES}

STATE_SCHEMA = T.StructType(
    [
        T.StructField("object_type", T.StringType(), False),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("records_synced", T.LongType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("counts_match", T.BooleanType()),
        T.StructField("runs_since_reconcile", T.LongType()),
        T.StructField("last_reconciled_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Defaults a new or migrated table gives columns that old rows lack.
COLUMN_DEFAULTS = {"is_deleted": False, "runs_since_reconcile": 0}
