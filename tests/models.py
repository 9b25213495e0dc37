"""Fake embedding models with predictable output for tests."""

import json
import sys

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LengthModel:
    """Embeds a text as ``[1, len(text)]``. Raises on the ``refused`` text so tests can fail a job."""

    def __init__(self, refused=None):
        self.refused = refused

    def embed_query(self, text):
        if text == self.refused:
            raise RuntimeError("the model is down")
        return [1.0, float(len(text))]

    def embed_documents(self, texts):
        return [self.embed_query(text) for text in texts]


class JsonVectorModel:
    """Parses the text as a JSON array and returns it as the embedding."""

    def embed_query(self, text):
        return json.loads(text)


class FlakyModel(LengthModel):
    """Fails the first attempt of every task to simulate executor loss."""

    def embed_documents(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")
        return super().embed_documents(texts)
