"""Run a corpus job from the command line or with spark-submit."""

from ebbline.cli import main
from ebbline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
