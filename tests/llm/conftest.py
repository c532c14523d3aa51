import pyarrow.parquet as pq
import pytest

from kilnbook.llm.datasets import TEXT_SCHEMAS
from tests.support.frames import to_arrow


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: frame(list(rows), "doc_id long, text string")


@pytest.fixture(scope="session")
def text_data(tmp_path_factory):
    """Return a factory that writes a data directory. Omitted datasets are empty, and short rows are padded with nulls."""

    def write_text_datasets(**datasets):
        data_dir = tmp_path_factory.mktemp("texts")
        for name, schema in TEXT_SCHEMAS.items():
            rows = [
                (*row, *[None] * (schema.count(",") + 1 - len(row)))
                for row in datasets.get(name, [])
            ]
            pq.write_table(to_arrow(rows, schema), data_dir / f"{name}.parquet")
        return str(data_dir)

    return write_text_datasets
