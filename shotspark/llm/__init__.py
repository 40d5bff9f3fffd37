"""Text corpus preprocessing for language model training.

One module per operator:

- ``main_text``: main content extraction from web pages
- ``language``: language identification
- ``quality``: quality scoring with a classifier trained on labels
- ``exact_duplicates``, ``near_duplicates``: exact and fuzzy document deduplication
- ``repeated_spans``: detection of long substrings that occur earlier in the corpus
- ``contamination``: benchmark contamination detection
- ``mixing``: domain resampling to target weights
- ``chat``: training conversations built from reply trees
- ``fill_in_middle``: fill-in-the-middle (FIM) training examples
- ``sentence_pieces``: SentencePiece encoding and decoding
- ``token_files``: token ids packed into fixed-length sequences
- ``manifest``: a Merkle root for the corpus and an inclusion proof for each document

``queries`` applies each operator to its input table. The remaining modules contain shared helpers
and code that runs inside tasks. Nothing else in the library depends on this package.
"""
