import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.queries import configure_local_worker_imports


@pytest.fixture(scope="session")
def table(spark):
    """Make a DataFrame from tuples and a schema such as "doc_id bigint, text string"."""
    configure_local_worker_imports(spark)

    def create_df(rows, ddl="doc_id bigint, text string"):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])
