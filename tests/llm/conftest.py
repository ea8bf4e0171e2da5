from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from retail_marts.llm.encoding import DEFAULT_TOKENIZER
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def definition(tokenizer_dir: Path) -> str:
    return (tokenizer_dir / DEFAULT_TOKENIZER).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def library(definition: str) -> Tokenizer:
    """Return the reference tokenizer from the `tokenizers` library, used on unchunked texts."""
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with extra columns that collide with the operators' internal and output columns."""
    return (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))
        .repartition(3)
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents: DataFrame) -> DataFrame:
    return odd_documents.filter("false")
