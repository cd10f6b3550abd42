import numpy as np

from custweave.llm.collisions import CollisionStore
from custweave.llm.corpus import to_keyed_texts
from custweave.llm.steps import TempTableScope
from tests.compare import assert_same_rows
from tests.llm.corpora import documents


def test_collisions_resolve_to_min_doc_for_hot_and_regular_keys(spark, as_if_large):
    keys = [1, *range(2, 40), *[1] * 150, 2, 3, 3]

    def extract_records(batch):
        batch_keys = np.array([int(text) for text in batch["text"].to_pylist()])
        return {
            "key": batch_keys,
            "doc": batch["doc"].to_numpy(),
            "variant": batch["variant"].to_numpy(),
        }

    texts = (
        to_keyed_texts(documents(spark, list(enumerate(map(str, keys)))))
        .drop("doc_id")
        .repartitionByRange(5, "doc")
    )
    with TempTableScope() as scope:
        collisions = CollisionStore(
            scope, texts, extract_records, "key long, doc long, variant int", ["doc"]
        )
        expected = [
            (doc, keys.index(key), keys.count(key))
            for doc, key in enumerate(keys)
            if keys.count(key) > 1
        ]
        assert_same_rows(
            collisions.rows("doc long, source_doc long, holders long"), expected
        )


def test_stored_row_count_is_bounded_for_hot_keys(spark, as_if_large):
    class RowCountingScope(TempTableScope):
        most_rows = 0

        def store(self, df):
            stored_df = super().store(df)
            self.most_rows = max(self.most_rows, stored_df.count())
            return stored_df

    def extract_records(batch):
        positions = np.tile(np.arange(500), len(batch))
        doc_columns = {
            name: batch[name].to_numpy().repeat(500) for name in ("doc", "variant")
        }
        return {"key": positions % 2 - 1, "place": positions, **doc_columns}

    texts = to_keyed_texts(
        documents(spark, [(doc, str(doc)) for doc in range(7, 27)])
    ).drop("doc_id")
    with RowCountingScope() as scope:
        collisions = CollisionStore(
            scope,
            texts,
            extract_records,
            "key long, doc long, variant int, place int",
            ["doc", "place"],
        )
        expected = [
            (doc, position, 7, position % 2, 5000)
            for doc in range(7, 27)
            for position in range(500)
        ]
        assert_same_rows(
            collisions.rows(
                "doc long, place int, source_doc long, source_place int, holders long"
            ),
            expected,
        )
    assert scope.most_rows < 20
