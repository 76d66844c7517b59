"""Operators that prepare text corpora for training language models.

* ``decontamination``   -- benchmark passages inside training documents (winnowing)
* ``quality_outliers``  -- text statistics and robust multivariate outliers
* ``near_duplicates``   -- near-copies of documents (SetSketch registers)
* ``web_archive``       -- WARC files and their globally ordered capture index
* ``source_mixing``     -- document copies that meet token targets per source
* ``token_shards``      -- token ids in searchable compressed shards (wavelet matrix)
* ``secret_scan``       -- credentials and other high-entropy strings
* ``language_id``       -- language of a text (recurrent network over bytes)
* ``chat_examples``     -- one training example per assistant reply
* ``line_dedup``        -- near-duplicate lines (exact set-similarity join)
* ``vector_codes``      -- vectors as one codebook entry per part (Orchard's search)
* ``vector_search``     -- exact largest inner products (MaxScore)
* ``conversation_tree`` -- shared beginnings of conversations (centroid decomposition)
* ``jobs``              -- the operators over a folder of tables
"""
