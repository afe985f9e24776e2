"""The complaints data set: its columns, cleaning rules and star layout.

The library's operators take column lists as arguments; this module holds the
one preset they are used with.
"""

from __future__ import annotations

from dataclasses import dataclass

# The twelve columns every delivered file must carry (case-sensitive, any order).
REQUIRED_COLUMNS: tuple[str, ...] = (
    "_id",
    "expediente",
    "fecha_ingreso",
    "anio_creacion",
    "estado_procesal",
    "razon_social",
    "nombre_comercial",
    "giro",
    "sector",
    "area_responsable",
    "estado",
    "motivo_reclamacion",
)

# Optional source column that is landed when present.
OPTIONAL_COLUMNS: tuple[str, ...] = ("monto_reclamado",)

# Text columns of a landed row, expediente through monto_reclamado.
TEXT_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS[1:] + OPTIONAL_COLUMNS

# A row is dropped when any of these is missing.
INCOMPLETE_IF_NULL: tuple[str, ...] = ("expediente", "fecha_ingreso", "estado_procesal")

# Descriptive text stripped of surrounding whitespace.
TRIMMED_COLUMNS: tuple[str, ...] = (
    "estado_procesal",
    "razon_social",
    "nombre_comercial",
    "giro",
    "sector",
    "area_responsable",
    "estado",
    "motivo_reclamacion",
)

# Lineage columns of a landed row and the order they define.
LINEAGE_COLUMNS: tuple[str, ...] = ("src_file", "src_line", "received_at")
SOURCE_ORDER: tuple[str, ...] = ("received_at", "src_file", "src_line")
LINE_KEY: tuple[str, ...] = ("src_file", "src_line")

LANDED_COLUMNS: tuple[str, ...] = ("_id",) + TEXT_COLUMNS + LINEAGE_COLUMNS

# Columns of the clean table, in order.
CLEAN_COLUMNS: tuple[str, ...] = LANDED_COLUMNS

UNRESOLVED_STATUS = "No Conciliada"
SETTLED_STATUS = "Conciliada"
OPEN_STATUS = "En Proceso"

# All case statuses, as they are written.
STATUSES: tuple[str, ...] = (
    "Conciliada",
    "No Conciliada",
    "En Proceso",
    "Desistimiento",
    "Improcedente",
    "Cancelada",
    "Archivada",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its name, surrogate key and natural-key columns."""

    name: str
    key: str
    columns: tuple[str, ...]

    @property
    def short_name(self) -> str:
        return self.name.removeprefix("dim_")


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_proveedor", "proveedor_id", ("razon_social", "nombre_comercial")),
    Dimension("dim_ubicacion", "ubicacion_id", ("estado", "area_responsable")),
    Dimension("dim_categoria", "categoria_id", ("giro", "sector")),
    Dimension("dim_motivo", "motivo_id", ("motivo_reclamacion",)),
)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_TABLE = "fact_quejas"
FACT_SOURCE_COLUMNS: tuple[str, ...] = (
    "_id",
    "expediente",
    "fecha_ingreso",
    "anio_creacion",
    "estado_procesal",
)
FACT_COLUMNS: tuple[str, ...] = FACT_SOURCE_COLUMNS + tuple(d.key for d in DIMENSIONS)

STAR_TABLES: tuple[str, ...] = (FACT_TABLE,) + tuple(d.name for d in DIMENSIONS)
