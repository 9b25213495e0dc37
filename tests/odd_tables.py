"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed JSON and vectors. Every grouping or
join key is skewed, with one hot value accounting for about a third of the rows.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearframe.sources.tables import DIMENSION, SCHEMAS

COLLECTION_NAMES = [
    "notes",
    "Notes",
    " notes",
    "0042",
    "",
    "a/b=c%20'\\",
    "café",
    "cafe\u0301",
]
WORDS = "amber birch cedar dune ember fjord grove heath inlet jade knoll lagoon marsh".split()
JSON_OBJECTS = [
    "{}",
    '{"page": 3}',
    '{ "page" : 3.0 }',
    '{"page": 0.3e1, "topic": "sea"}',
    '{"page": "3", "topic": "s\\u0065a", "source": "a.md"}',
    '{"source": "b.md", "public": true, "topic": "land"}',
    '{"public": 1, "topic": 7, "source": 7}',
    '{"topic": null}',
    '{"tags": ["x", "y"], "owner": {"team": "t", "level": 1}}',
    '{"owner": {"level": 1.0, "team": "t"}}',
    '{"tags": ["y", "x"], "doc.type": "md", "": "", "topic": "", "source": ""}',
]
INVALID_JSON_OBJECTS = [
    '{"page": 3',
    "{'page': 3}",
    '["page", 3]',
    "3",
    "",
    '{"page": 3} x',
    "null",
]
MAX_INT = 2**31 - 1


def write_edge_case_tables(output_dir, seed=7):
    """Write every input table to ``output_dir`` as Parquet. Requires an active Spark session."""
    sampler = _SkewedSampler(seed)
    for table_name, rows in _generate_tables(sampler).items():
        sampler.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )


class _SkewedSampler(random.Random):
    """Samples skewed data: one hot value a third of the time, and occasional edge cases."""

    def __init__(self, seed):
        super().__init__(seed)
        self.centers = [self.noise() for _ in range(5)]

    def mixed(self, hot_value, typical_value, edge_cases):
        roll = self.random()
        return (
            hot_value
            if roll < 1 / 3
            else typical_value if roll < 0.85 else self.choice(edge_cases)
        )

    def noise(self, scale=0.125):
        return [self.gauss(0, scale) for _ in range(DIMENSION)]

    def vector(self):
        hot_vector = self.centers[0]
        jittered = [x + y for x, y in zip(self.choice(self.centers), self.noise(0.04))]
        scaled = [
            [x * factor for x in hot_vector] for factor in (0, 2, -1, 2**-80, 2**12)
        ]
        invalid = [None, [], jittered[1:], [*jittered, 0.0]]
        invalid += [
            [bad_value, *jittered[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        return self.mixed(hot_vector, jittered, scaled + invalid)

    def name(self, *extra_names):
        return self.mixed(
            "DefaultCollection",
            self.choice(COLLECTION_NAMES[:2]),
            [*COLLECTION_NAMES, *extra_names],
        )

    def id(self):
        return self.mixed(
            "id-0", f"id-{self.randrange(60)}", [None, None, "", "ID-1", "id-1 "]
        )

    def ids(self):
        return self.mixed(
            ["id-0"], [self.id() for _ in range(self.randrange(9))], [None, []]
        )

    def text(self, *extra_texts):
        words = " ".join(self.choices(WORDS, k=self.randrange(2, 9)))
        edge_cases = [
            "",
            "12 ?!",
            words.upper(),
            "am\u212aerébirch\U0001f332",
            f"{words}\n" * 300,
        ]
        return self.mixed("amber birch", words, [*edge_cases, *extra_texts])

    def metadata(self):
        hot_value = '{"source": "a.md", "page": 3}'
        return self.mixed(
            hot_value, self.choice([None, *JSON_OBJECTS]), INVALID_JSON_OBJECTS
        )

    def filter(self):
        return self.mixed(
            '{"topic": "sea"}', self.choice(JSON_OBJECTS[1:]), INVALID_JSON_OBJECTS
        )

    def moment(self):
        return datetime(1969, 12, 31, tzinfo=UTC) + timedelta(
            hours=6 * self.randrange(12)
        )

    def options(self):
        return {
            "k": self.mixed(None, self.randrange(1, 8), [0, -1, MAX_INT]),
            "fetch_k": self.mixed(None, self.randrange(1, 12), [0, -1, 40]),
            "lambda_mult": self.mixed(
                None, self.random(), [0.0, 1.0, -2.0, math.nan, math.inf]
            ),
            "ef_search": self.mixed(None, self.randrange(8, 40), [0, -1, MAX_INT]),
            "metadata_filter": self.choice([None, "{}", self.filter(), self.filter()]),
        }

    def log(self, key_column, num_rows, make_row):
        """Generate ``num_rows`` numbered rows plus redelivered duplicates, mostly of the first row."""
        timestamp_columns = ("sent_at", "asked_at", "changed_at")
        rows = [
            {
                key_column: 2**40 + 3 * n,
                **dict.fromkeys(timestamp_columns, self.moment()),
                **make_row(),
            }
            for n in range(num_rows)
        ]
        return rows + rows[:1] * (num_rows // 3) + self.choices(rows, k=num_rows // 10)


def _generate_tables(sampler):
    def make_content(*extra_texts):
        text = sampler.text(*extra_texts)
        return {
            "page_content": text,
            "embedding": sampler.vector(),
            "metadata": sampler.metadata(),
        }

    def make_request(**fields):
        return {"collection_name": sampler.name("empty", "unknown"), **fields}

    def make_document():
        ids = {
            "id": sampler.choice([None, sampler.id()]),
            "caller_id": sampler.choice([None, sampler.id()]),
        }
        call_no = sampler.mixed(1, sampler.randrange(40), [-1])
        return (
            {"collection_name": sampler.name(None, "new"), "call_no": call_no}
            | ids
            | make_content(None)
        )

    def make_batch():
        size = sampler.randrange(1, 6)
        texts = [sampler.text(None) for _ in range(size)]
        return {
            "collection_name": sampler.name(None, "new"),
            "texts": sampler.mixed(texts, texts, [None, []]),
            "ids": sampler.mixed(
                None, [sampler.id() for _ in texts], [[], ["id-1"] * 7]
            ),
            "metadatas": sampler.mixed(
                None, [sampler.metadata() for _ in texts], [[], ["{}"] * 7]
            ),
        }

    def make_change():
        ops = ["upsert", "delete", "delete_where", "clear", "drop", "Upsert"]
        (op,) = sampler.choices(ops, [70, 15, 9, 1.5, 1.5, 3])
        return make_request(
            op=op,
            id=sampler.id(),
            metadata_filter=sampler.filter(),
            **make_content(None),
        )

    def make_delete_request():
        ids = sampler.choice([None, sampler.ids() or []])
        has_filter = sampler.random() < (0.93 if ids is None else 0.1)
        return make_request(
            ids=ids, metadata_filter=sampler.filter() if has_filter else None
        )

    def make_text_query():
        profile = sampler.choice([None, "missing", *map(str, range(12))])
        return make_request(
            profile_name=profile, query_text=sampler.text(None), **sampler.options()
        )

    def make_label():
        query_id = 2**40 + 3 * sampler.mixed(1, sampler.randrange(70), [-5])
        return {
            "query_id": query_id,
            "id": sampler.id() or "",
            "grade": sampler.choice([None, 0, 1, 2]),
        }

    record_collections = [sampler.name("unregistered") for _ in range(240)]
    metrics = [None, "cosine", "ip", "L2", "l2"]
    search_types = [None, "similarity", "mmr", "filter", "filter", "MMR"]
    return {
        "vector_collections": [
            {
                "collection_name": name,
                "metric": metrics[n % 5],
                "ef_search": sampler.choice([None, 20]),
                "drop_old": n % 3 == 1,
            }
            for n, name in enumerate(["DefaultCollection", *COLLECTION_NAMES, "empty"])
        ],
        "retriever_profiles": [
            {
                "profile_name": str(n),
                "search_type": search_types[n % 6],
                **sampler.options(),
            }
            for n in range(12)
        ],
        "token_vectors": [
            {"token": word, "weights": sampler.noise()} for word in [*WORDS, "Dune"]
        ],
        "stored_records": [
            {
                "record_no": 7 * n - 50,
                "collection_name": name,
                "id": f"id-{record_collections[:n].count(name)}",
            }
            | make_content()
            for n, name in enumerate(record_collections)
        ],
        "incoming_documents": sampler.log("doc_no", 120, make_document),
        "text_batches": sampler.log("batch_no", 45, make_batch),
        "record_changes": sampler.log("change_no", 150, make_change),
        "delete_requests": sampler.log("request_no", 40, make_delete_request),
        "id_lookups": sampler.log(
            "lookup_id", 40, lambda: make_request(ids=sampler.ids())
        ),
        "vector_queries": sampler.log(
            "query_id",
            80,
            lambda: make_request(embedding=sampler.vector(), **sampler.options()),
        ),
        "text_queries": sampler.log("query_id", 80, make_text_query),
        "relevance_labels": sampler.log("label_id", 300, make_label),
        "embeddings": [
            {
                "vec_id": n,
                "embedding": sampler.vector(),
                "label": sampler.mixed(0, n % 5, [None, n]),
            }
            for n in range(100)
        ],
        "documents": [{"doc_id": n, "text": sampler.text(None)} for n in range(100)],
        "benchmark": [{"item_id": n, "text": sampler.text()} for n in range(10)],
    }
