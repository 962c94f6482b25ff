"""Plain single-machine versions of the operators' contracts, for comparison in tests."""
import re


def jaccard(docs, percent=75, width=5):
    """doc_id -> (n_shingles, component_id, n_links)."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    near = {n: [m for m in range(len(docs)) if m != n and sets[n] and 100 * len(sets[n] & sets[m]) >= percent * len(sets[n] | sets[m])]
            for n in range(len(docs))}
    out = {}
    for n in near:
        seen, todo = {n}, [n]
        while todo:
            new = [m for m in near[todo.pop()] if m not in seen]
            seen.update(new)
            todo += new
        out[docs[n][0]] = (len(sets[n]), min(docs[m][0] for m in seen), len(near[n]))
    return out


def repeats(docs, window=35):
    """doc_id -> (n_words, n_removed, kept text)."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    seen = {}
    for own in words:
        for i in range(len(own) - window + 1):
            seen[tuple(own[i:i + window])] = seen.get(tuple(own[i:i + window]), 0) + 1
    out = {}
    for (doc, _), own in zip(docs, words):
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def contamination(docs, items, window=13):
    """doc_id -> (n_words, n_hit, item_ids)."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    runs = {}
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            runs.setdefault(tuple(own[i:i + window]), set()).add(str(item))
    sizes = {len(r) for r in runs}
    out = {}
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    found |= runs[tuple(own[i:i + size])]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def neighbours(vectors, queries, k=20, scale=64):
    """query_id -> [(vec_id, score)] of (vec_id, vector) rows; queries are positions."""
    import math
    whole = [None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(scale * x) for x in v] for _, v in vectors]
    return {vectors[q][0]: sorted(((vectors[n][0], sum(a * b for a, b in zip(whole[q], v))) for n, v in enumerate(whole) if n != q and v is not None),
                                  key=lambda x: (-x[1], x[0]))[:k] for q in queries if whole[q] is not None}
