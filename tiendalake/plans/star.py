"""The wide fact table as a star: a narrow fact and three dimensions with
permanent number keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.identity import numbered
from ..operators.tables import Warehouse
from ..session import saved_table

# Dimension table -> its key and its columns, in the order that new keys follow.
DIMENSIONS = {
    "dim_compras": ("order_key", ("factura", "venta_id", "periodo", "fecha_orden", "fecha_envio", "estado", "metodo_pago",
                                  "grupo_dias_abierto", "vendedor", "departamento")),
    "dim_clientes": ("customer_key", ("cliente_id", "num_documento", "tipo_documento", "nombre_cliente", "tipo_cliente")),
    "dim_productos": ("product_key", ("categoria", "subcategoria", "producto")),
}
FACT_TABLE = "fact_ventas"
MEASURES = ("detalle_id", "tienda", "unidades", "subtotal")


def star_tables() -> dict[str, tuple[T.StructType, None]]:
    """Schemas of the star's tables, for a :class:`Warehouse`."""
    def struct(keys: tuple[str, ...], columns: tuple[str, ...]) -> T.StructType:
        return T.StructType([*[T.StructField(k, T.LongType()) for k in keys], *[schemas.GOLD_FACT[c] for c in columns]])

    tables = {name: (struct((key,), columns), None) for name, (key, columns) in DIMENSIONS.items()}
    return tables | {FACT_TABLE: (struct(tuple(k for k, _ in DIMENSIONS.values()), MEASURES), None)}


def _digest(columns: tuple[str, ...]) -> Column:
    """128 bits that stand for a combination of values, a missing one unlike any other."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(i), missing, *columns).alias(f"h{i}") for i in range(2)])


def load_star(wh: Warehouse, gold: DataFrame, now: _dt.datetime = schemas.DEFAULT_NOW) -> None:
    """Loads the fact table into the star's tables of ``wh``.

    A dimension holds every combination of its columns once, NULL equal to
    NULL.  Known combinations keep their keys for good; new ones are numbered
    from the highest key on, in the order of their columns.
    """
    # The fact table is computed once; past that, its rows carry digests in place of what the dimensions hold.
    gold = saved_table(gold.select(*dict.fromkeys([c for _, columns in DIMENSIONS.values() for c in columns]), *MEASURES), "star-fact")
    fact = gold.select(*MEASURES, *[_digest(columns).alias(name) for name, (_, columns) in DIMENSIONS.items()])
    for name, (key, columns) in DIMENSIONS.items():
        known = wh.read(name)
        found = gold.select(*columns).distinct().withColumn("_digest", _digest(columns))
        new = found.join(known.select(_digest(columns).alias("_digest")), "_digest", "left_anti").drop("_digest")
        highest = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        wh.overwrite(name, known.unionByName(numbered(new, key, columns, highest)), now)
        fact = fact.join(wh.read(name).select(_digest(columns).alias(name), key), name).drop(name)
    wh.overwrite(FACT_TABLE, fact.select(*[k for k, _ in DIMENSIONS.values()], *MEASURES), now)
