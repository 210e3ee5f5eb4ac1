"""Keep NumPy's BLAS to one thread inside Spark tasks.

Spark already runs one task per core; a multi-threaded BLAS in every Python worker
oversubscribes the machine and can slow small matrix work by two orders of magnitude.
Sessions may set ``spark.executorEnv.OPENBLAS_NUM_THREADS=1``; this module also limits
the already-loaded library at run time, so the kernel is safe under any session.
"""

from __future__ import annotations

import ctypes
import importlib
import os

_SETTERS = (
    "scipy_openblas_set_num_threads64_",
    "scipy_openblas_set_num_threads",
    "openblas_set_num_threads64_",
    "openblas_set_num_threads",
    "MKL_Set_Num_Threads",
)
_done = False


def _loaded_blas_paths() -> list[str]:
    paths = []
    try:
        with open("/proc/self/maps") as fh:
            for line in fh:
                part = line.rsplit(" ", 1)[-1].strip()
                name = os.path.basename(part).lower()
                if ("openblas" in name or "mkl_rt" in name) and part not in paths:
                    paths.append(part)
    except OSError:
        pass
    return paths


def limit_blas_threads(n: int = 1) -> None:
    """Set the thread count of every loaded OpenBLAS/MKL to ``n`` (once per process)."""
    global _done
    if _done:
        return
    importlib.import_module("numpy")  # maps the BLAS library into this process

    for path in _loaded_blas_paths():
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SETTERS:
            fn = getattr(lib, name, None)
            if fn is not None:
                fn(ctypes.c_int(n))
                break
    _done = True
