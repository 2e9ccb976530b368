"""Every module imports without a running Spark session."""

import importlib
import subprocess
import sys


def test_modules_import_without_spark():
    code = ("import importlib, pkgutil, storemart\n"
            "for m in pkgutil.walk_packages(storemart.__path__, 'storemart.'):\n"
            "    importlib.import_module(m.name)\n")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                          cwd=importlib.import_module("storemart").__path__[0] + "/..")
    assert done.returncode == 0, done.stderr
