"""``python -m tierline``: the command line of :mod:`tierline.cli`."""

from tierline.cli import main

if __name__ == "__main__":
    main()
