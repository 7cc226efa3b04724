"""The page pass: one Arrow-batched Python step that reads captured markup.

Spark has no HTML reader (its ``xpath`` functions reject ordinary HTML), so each capture's
``html`` goes through :mod:`parcelflow.functions.markup` exactly once, inside the task that
scanned it. The pass emits only the narrow columns asked for; key columns are passed
through as Arrow arrays without copying. Everything downstream is Column expressions.

Run the pass before any shuffle: raw HTML never crosses the network, only its results.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from parcelflow.functions import markup
from parcelflow.session import checkpoint_dir

_LINK = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)
JSONLD_OBJECT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("obj", T.StringType()),
        T.StructField("offer", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("floor_value", T.StringType()),
        T.StructField("floor_unit", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("list_items", T.ArrayType(_ENTRY)),
        T.StructField("deep_items", T.ArrayType(_LINK)),
    ]
)
ANCHOR = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# Output name -> (Spark fields it adds).
OUTPUTS: dict[str, list[T.StructField]] = {
    "title_html": [T.StructField("title_html", T.StringType())],
    "node_text": [T.StructField("node_text", T.StringType())],
    "jsonld": [
        T.StructField("scripts", T.IntegerType()),
        T.StructField("invalid", T.IntegerType()),
        T.StructField("objects", T.ArrayType(JSONLD_OBJECT)),
    ],
    "anchors": [T.StructField("anchors", T.ArrayType(ANCHOR))],
    "cards": [
        T.StructField("price_elements", T.IntegerType()),
        T.StructField("cards", T.ArrayType(T.StringType())),
        T.StructField("loose_prices", T.ArrayType(T.StringType())),
    ],
    "visible_text": [T.StructField("visible_text", T.StringType())],
}

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``parcelflow`` importable in Python workers (once per SparkContext).

    The package is zipped in memory and written to the shared checkpoint folder, named by
    a digest of its contents, and added from there; no machine-local folder is involved,
    so it works the same in local mode and on a cluster.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in sorted(os.walk(pkg_dir)):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(pkg_dir)))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_dir(spark).rstrip('/')}/pyfiles/parcelflow-{digest}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _compute(name: str, pages: list, bases: list) -> list[pa.Array]:
    n = len(pages)
    if name == "title_html":
        vals = [markup.html_title(p) if p else None for p in pages]
        return [pa.array(vals, pa.string())]
    if name == "node_text":
        vals = [markup.node_text(p) if p is not None else None for p in pages]
        return [pa.array(vals, pa.string())]
    if name == "visible_text":
        vals = [markup.visible_text(p) if p is not None else None for p in pages]
        return [pa.array(vals, pa.string())]
    if name == "jsonld":
        scripts, invalid, objects = [], [], []
        for p in pages:
            if p is None:
                scripts.append(None)
                invalid.append(None)
                objects.append(None)
                continue
            s, i, objs = markup.jsonld_objects(p)
            scripts.append(s)
            invalid.append(i)
            objects.append(objs)
        return [
            pa.array(scripts, pa.int32()),
            pa.array(invalid, pa.int32()),
            pa.array(objects, to_arrow_type(T.ArrayType(JSONLD_OBJECT))),
        ]
    if name == "anchors":
        vals = [
            markup.anchors(p, bases[i]) if p is not None else None
            for i, p in enumerate(pages)
        ]
        return [pa.array(vals, to_arrow_type(T.ArrayType(ANCHOR)))]
    if name == "cards":
        counts, cards, loose = [], [], []
        for p in pages:
            if p is None:
                counts.append(None)
                cards.append(None)
                loose.append(None)
                continue
            c, found, alone = markup.card_report(p)
            counts.append(c)
            cards.append(found)
            loose.append(alone)
        texts = pa.list_(pa.string())
        return [pa.array(counts, pa.int32()), pa.array(cards, texts), pa.array(loose, texts)]
    raise ValueError(f"unknown page pass output {name!r} (n={n})")


def page_pass(
    df: DataFrame,
    outputs: list[str],
    keep: list[str],
    html_col: str = "html",
    base_col: str | None = None,
    only_where: dict[str, str] | None = None,
) -> DataFrame:
    """Add the requested ``outputs`` (keys of :data:`OUTPUTS`) to ``df[keep]``.

    ``base_col`` names the URL that relative anchors resolve against; it is needed only
    for ``anchors``. ``only_where`` maps an output to a boolean column: the output is
    worked out only on rows where that column is true and is NULL elsewhere, so a job
    that already has a value (say, captured body text) does not parse for it again.
    """
    unknown = [o for o in outputs if o not in OUTPUTS]
    if unknown:
        raise ValueError(f"unknown page pass outputs: {unknown}")
    ship_package(df.sparkSession)
    only_where = dict(only_where or {})
    in_cols = list(
        dict.fromkeys(keep + [html_col] + ([base_col] if base_col else []) + list(only_where.values()))
    )
    src = df.select(*in_cols)
    keep_fields = [src.schema[c] for c in keep]
    out_fields = list(keep_fields)
    for o in outputs:
        out_fields.extend(OUTPUTS[o])
    schema = T.StructType(out_fields)
    names = [f.name for f in out_fields]
    wanted = list(outputs)

    def run(batches):
        for batch in batches:
            pages = batch.column(in_cols.index(html_col)).to_pylist()
            bases = (
                batch.column(in_cols.index(base_col)).to_pylist()
                if base_col
                else [None] * len(pages)
            )
            arrays = [batch.column(in_cols.index(c)) for c in keep]
            for o in wanted:
                todo = pages
                if o in only_where:
                    mask = batch.column(in_cols.index(only_where[o])).to_pylist()
                    todo = [p if m else None for p, m in zip(pages, mask)]
                arrays.extend(_compute(o, todo, bases))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return src.mapInArrow(run, schema)
